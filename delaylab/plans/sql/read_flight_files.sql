SELECT file_name, $fields FROM ($parsed_lines)
