{{dim_time}}
