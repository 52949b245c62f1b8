SELECT DISTINCT * FROM change_log
