"""Jobs that process JSON documents from landed bulk request files."""
