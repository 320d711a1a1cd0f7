-- Follows a table "snapshots". "opened": whether each is readable. "elements": what it lists.
opened AS (
    SELECT object_name, payload, body,
           coalesce(json_type(body) = 'OBJECT'
                    AND coalesce(json_type(body, '$.matches'), 'NULL') IN ('ARRAY', 'NULL'),
                    false) AS readable,
           CASE WHEN readable THEN json_extract(body, '$.matches[*]') END AS listed
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM snapshots)),
elements AS (
    SELECT object_name, (place - 1)::INT AS pos,
           CASE WHEN json_type(element) = 'OBJECT' THEN element END AS doc
    FROM (SELECT object_name, unnest(listed) AS element, generate_subscripts(listed, 1) AS place
          FROM opened))
