SELECT table_name,
       if(table_name LIKE 'dim%' OR table_name = 'fact_enterprise_health', 1, 2) AS built_in_attempt,
       row_count
FROM refresh_warehouse
