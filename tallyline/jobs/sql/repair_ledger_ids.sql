SELECT * FROM {{repairable_ids}}
