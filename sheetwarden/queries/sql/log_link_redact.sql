-- uses: well_formed_lines
SELECT regexp_extract(doc ->> 'secure_link', '^[^?#]*') AS safe_link, count(*) AS exposed_lines,
    count(DISTINCT doc ->> 'secure_link') AS variants,
    min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at
FROM well_formed_lines
WHERE json_type(doc, 'secure_link') = 'VARCHAR' AND regexp_matches(doc ->> 'secure_link', '[?#]')
GROUP BY ALL
