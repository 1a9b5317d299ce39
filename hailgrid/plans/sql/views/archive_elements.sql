-- uses: files
SELECT file_path, stream, path_model, path_time, unnest(range(len(elements)))::INT AS position,
       unnest(elements)::VARCHAR AS payload
FROM files
