"""Jobs for user activity and home locations."""
