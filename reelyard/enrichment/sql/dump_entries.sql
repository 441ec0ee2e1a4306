SELECT * FROM (
    SELECT regexp_replace(title, '^Encyclopedia: ', '') AS name, url, nullif(abstract, '') AS abstract FROM abstract_docs
)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY abstract NULLS LAST, url NULLS LAST) = 1
