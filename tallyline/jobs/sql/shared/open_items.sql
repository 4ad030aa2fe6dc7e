SELECT * FROM {{first_copies}} WHERE NOT {{is_recorded}}
