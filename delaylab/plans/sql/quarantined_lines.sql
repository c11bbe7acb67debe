SELECT file_name, verdict AS reason, line_text FROM ($judged_lines) WHERE verdict NOT IN ('good', 'blank')
