SELECT file_name, line_text, reason
FROM judged_lines
WHERE file_hour IS NOT NULL AND NOT blank AND reason IS NOT NULL
