SELECT * FROM {{outages}}
