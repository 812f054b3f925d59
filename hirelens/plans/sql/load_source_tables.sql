SELECT table_name, count(*)::INT AS column_count, row_count
FROM row_counts
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
