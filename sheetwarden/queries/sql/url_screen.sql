-- uses: submission_source
SELECT link,
    lower(regexp_extract(link, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) AS scheme,
    if(scheme = '', '', regexp_extract(link, '://([^/?#]*)', 1)) AS authority,
    scheme = 'https' AND authority IN ('repo.example', 'share.example') AS allowed,
    regexp_extract(link, '^[^?#]*') AS safe_link
FROM (
    SELECT url AS link FROM dataset_files
    UNION SELECT secure_link FROM submission_source WHERE secure_link <> ''
)
