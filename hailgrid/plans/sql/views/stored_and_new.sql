-- uses: archive_elements, messages
SELECT stream, file_path, NULL::TIMESTAMP AS publish_window, payload FROM archive_elements
UNION ALL
SELECT stream, NULL, publish_window, payload FROM messages
