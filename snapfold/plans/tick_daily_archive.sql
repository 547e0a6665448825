-- Archived and local lines of every file, as a bag union.
SELECT file_name, store AS origin, line_no, datetime, value FROM tick_lines
