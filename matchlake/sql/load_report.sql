-- Follows "opened" and "judged", the elements with whether each is "wanted" and any "cause".
SELECT object_name,
       CASE WHEN NOT readable THEN 'SKIPPED' WHEN count(cause) > 0 THEN 'REJECTED'
            ELSE 'LOADED' END AS outcome,
       count(pos)::INT AS elements, count(*) FILTER (wanted)::INT AS kept,
       count(cause)::INT AS violations,
       CASE WHEN readable THEN arg_min('element ' || pos || ': ' || cause, pos)
            WHEN NOT json_valid(payload) THEN 'payload is not valid JSON'
            WHEN json_type(any_value(body)) = 'OBJECT' THEN 'matches is not an array'
            ELSE 'payload is not a JSON object' END AS reason
FROM opened LEFT JOIN judged USING (object_name)
GROUP BY object_name, readable, payload
