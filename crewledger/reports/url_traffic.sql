SELECT split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                             '/', 1), '?', 1) AS url_host,
       CASE WHEN contains(address, '/') THEN split_part(address[strpos(address, '/') + 1:], '?', 1)
            WHEN contains(address, '?') THEN '' ELSE address END AS url_path,
       nullif(string_split(string_split(page_url, 'utm_source=')[2], '&')[1], '') AS utm_source,
       count(*) AS event_count, count(DISTINCT distinct_id) AS visitors
FROM (SELECT *, replace(replace(page_url, 'http://', ''), 'https://', '') AS address FROM web_events)
GROUP BY ALL
