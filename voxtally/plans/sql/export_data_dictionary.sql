SELECT file_id, column_no, short_name, original_name FROM file_dictionaries
