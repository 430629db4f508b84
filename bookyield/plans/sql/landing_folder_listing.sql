SELECT file_name, strlen(content) AS size_bytes FROM webhook_files
