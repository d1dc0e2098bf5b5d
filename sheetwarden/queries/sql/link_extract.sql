SELECT page_url,
    CASE WHEN http_status < 400
        THEN nullif(regexp_extract(html, 'href="(https://repo\.example/[^"]+\.xlsx?)"', 1), '')
    END AS link,
    string_split(link, '/')[-1] AS file_name
FROM resource_pages
