SELECT * FROM {{suggestions}}
