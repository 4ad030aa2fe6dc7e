SELECT * FROM {{report}}
