WITH records AS {{delivered}}
SELECT * FROM {{flattened}}
