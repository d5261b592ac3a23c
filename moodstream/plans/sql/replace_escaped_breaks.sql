-- replace_escaped_breaks: reference result in DuckDB SQL over the stored tables.
SELECT line_id, regexp_replace(value, '\\[rn]', '[ ]', 'g') AS value FROM post_lines
