SELECT table_type, year, file_path, covering_files FROM {{year_rivals}} WHERE place = 1
