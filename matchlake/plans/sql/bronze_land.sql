WITH ${landed}
SELECT object_name, strlen(payload) AS size_bytes, sha256(payload) AS sha256 FROM landed
