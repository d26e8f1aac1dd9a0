SELECT table_name, row_count, row_count > 0 AS passed FROM {{_star_counts}}
