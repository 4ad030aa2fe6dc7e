SELECT string_agg(DISTINCT email, ';' ORDER BY email)
FROM recipients
WHERE recipient_id = 283 AND email <> ''
