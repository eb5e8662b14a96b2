-- The elements of every manifest that is a JSON array.
WITH arrays AS (
    SELECT manifest_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM url_manifests
), entries AS (
    SELECT manifest_id, unnest(range(len(elements))) AS idx, unnest(elements) AS element FROM arrays
)
SELECT manifest_id, idx, CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS product_url
FROM entries
