WITH @resolved_lines
SELECT file_id, canonical, position, matched_by FROM resolved
