SELECT source_file,
    coalesce(nullif(list_reduce(
        string_split(if(starts_with(source_file, '/'), '', '/srv/shots/') || source_file, '/'),
        lambda path, segment: CASE
            WHEN segment IN ('', '.') THEN path
            WHEN segment = '..' THEN regexp_replace(path, '/[^/]*$', '')
            ELSE path || '/' || segment END), ''), '/') AS resolved_path,
    starts_with(resolved_path, '/srv/shots/') AS allowed,
    n_events
FROM (SELECT source_file, count(*) AS n_events FROM camera_events GROUP BY source_file)
