-- Credited offers and hires in one list.
SELECT 'offer' AS kind, * FROM credited_offers
UNION ALL BY NAME
SELECT 'hire' AS kind, * FROM credited_hires
