-- The stored reviews with each part of the text squashed.
SELECT *,
    trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS body_line,
    trim(regexp_replace(coalesce(pros, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS pros_line,
    trim(regexp_replace(coalesce(cons, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS cons_line,
    concat_ws(
        chr(10), nullif(body_line, ''), 'Pros: ' || nullif(pros_line, ''), 'Cons: ' || nullif(cons_line, '')
    ) AS combined
FROM reviews
