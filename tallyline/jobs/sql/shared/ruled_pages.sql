WITH pages AS {{responses}}, records AS {{unnested}}
SELECT * FROM {{ruled}}
