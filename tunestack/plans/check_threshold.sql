SELECT table_name, row_count, row_count > 22 AS passed FROM {{_star_counts}}
