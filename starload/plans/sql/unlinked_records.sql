-- The distributor shops that name no master shop.
SELECT id, dist_center_id, shop_name FROM distributor_shops WHERE shop_id IS NULL
