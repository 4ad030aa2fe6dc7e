SELECT
    row_id, payment_id, amount, batch_id, true AS processed,
    if(row_id IN (SELECT row_id FROM {{report}}), true, reported) AS reported,
    NOT staged.processed AS changed
FROM staged
