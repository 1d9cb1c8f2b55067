-- uses: judged_lines
SELECT line_id, topic, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
