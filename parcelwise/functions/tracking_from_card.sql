-- Tracking text, else the mode part of the card.
SELECT id, CASE WHEN tracking_ref IS NOT NULL AND tracking_ref <> '' THEN tracking_ref
                ELSE trim(split_part(card_name, '|', 1)) END AS tracking
FROM ledger
