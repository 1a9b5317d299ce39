-- Each archive file with the parts of its path, and its `elements` if it is readable.
WITH matched AS (
    SELECT *, regexp_extract(
        file_path,
        '^((driver|passenger|trip)-events/(?:([^/]+)/(\d{4}/\d\d/\d\d/\d\d-\d\d-\d\d)|'
            || '(\d{4}/\d\d/\d\d/\d\d-\d\d-\d\d)/([^/]+)))/(\d{2,9})\.json$',
        ['folder', 'stream', 'model', 'time', 'old_time', 'old_model', 'number']) AS part
    FROM archive_files
)
SELECT file_path, make_timestamp(epoch_us(written_at)) AS written_at, file_text, part.folder,
       part.stream, if(part.time = '', 'old', 'current') AS layout,
       part.model || part.old_model AS path_model, try_cast(part.number AS BIGINT) AS file_number,
       try_strptime(part.time || part.old_time, '%Y/%m/%d/%H-%M-%S') AS path_time,
       path_time IS NULL AS is_stray,
       json_extract(if(NOT is_stray AND json_valid(file_text) AND regexp_matches(file_text, '^\s*\[')
                       AND NOT regexp_matches(regexp_replace(file_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                              '(?i)nan|inf|,\s*[\]}]'),
                       file_text, NULL), '$[*]') AS elements
FROM matched
