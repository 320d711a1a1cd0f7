WITH snapshots AS (SELECT * FROM bronze_snapshots),
${parsed}
SELECT object_name, pos, match_id, len(json_keys(doc))::INT AS field_count,
       json_array_length(listed)::INT AS referee_count, listed AS referees, doc::VARCHAR AS raw_json
FROM (SELECT *, CASE WHEN doc IS NULL THEN NULL
                     WHEN list_distinct(json_type(doc, '$.referees[*]')) = ['OBJECT']
                         THEN doc ->> 'referees'
                     ELSE '[]' END AS listed
      FROM parsed)
