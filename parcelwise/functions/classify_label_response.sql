-- Ledger status and success implied by each result message.
SELECT id,
       CASE WHEN contains(failure_reason, 'status is picked_up') THEN 'picked_up'
            WHEN contains(failure_reason, 'status is shipped') THEN 'shipped'
            WHEN contains(failure_reason, 'status is delivered') THEN 'delivered'
            WHEN contains(failure_reason, 'status is pending') THEN 'pending'
            WHEN contains(failure_reason, 'éxito') THEN 'guide_obtained' END AS status,
       NOT coalesce(contains(failure_reason, 'Error') OR contains(failure_reason, 'Advertencia'), false) AS success
FROM ledger
