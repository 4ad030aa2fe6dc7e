SELECT * FROM {{forced}}
