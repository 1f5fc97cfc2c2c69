SELECT file_name, line_no, dataset, reason FROM {{checked_lines}} WHERE reason IS NOT NULL
