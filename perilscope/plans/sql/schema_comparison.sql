-- Column-by-column comparison of the two loss schemas, with Spark type names.
WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS pos,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
                          ELSE lower(data_type) END AS t
    FROM information_schema.columns WHERE table_name IN ('gu_losses', 'gr_losses')
), l AS (SELECT * FROM cols WHERE table_name = 'gu_losses'), r AS (SELECT * FROM cols WHERE table_name = 'gr_losses')
SELECT coalesce(l.column_name, r.column_name) AS ColumnName, l.t AS LeftType, r.t AS RightType, l.pos AS LeftPosition,
       r.pos AS RightPosition, coalesce(l.t = r.t AND l.pos = r.pos, FALSE) AS Same
FROM l FULL JOIN r ON l.column_name = r.column_name
