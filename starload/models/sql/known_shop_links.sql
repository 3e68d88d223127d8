-- The distributor shops that get a suggestion, with the shop that each is linked to now.
SELECT d.id AS distributor_shop_id, s.id AS known_shop_id
FROM distributor_shops d LEFT JOIN shops s ON s.id = d.shop_id
WHERE s.id IS NULL OR d.synced_at >= TIMESTAMP '2025-01-01'
