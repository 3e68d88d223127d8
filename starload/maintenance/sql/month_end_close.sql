-- What every close finds each order and payment to be worth, where that differs from the last one.
WITH items AS (
  SELECT 'sales' AS ledger, id, order_date AS dated, synced_at, net_sales AS worth FROM shop_orders
  UNION
  SELECT 'collections', id, created_date, synced_at,
         if(lower(rtrim(order_status, ' ')) = 'paid', amount, 0)
  FROM shop_order_transactions
), edits AS (
  SELECT 'sales' AS ledger, shop_order_id AS item, id, changed_at, synced_at,
         if(is_deleted, 0, net_sales) AS worth
  FROM shop_order_changes
  UNION
  SELECT 'collections', shop_transaction_id, id, changed_at, synced_at,
         if(lower(rtrim(order_status, ' ')) = 'paid', (SELECT max(amount)
            FROM shop_order_transactions t WHERE t.id = shop_transaction_id), 0)
  FROM payment_status_changes
), months AS (
  SELECT date_trunc('month', synced_at)::DATE AS posting_month FROM items
  UNION SELECT date_trunc('month', synced_at)::DATE FROM edits
), closes AS (
  SELECT i.ledger, i.id AS source_id, posting_month,
         date_trunc('month', i.dated)::DATE AS business_month,
         coalesce(if(e.id IS NULL, i.worth, e.worth), 0)::DECIMAL(29, 4) AS worth
  FROM items i
  JOIN months ON date_trunc('month', i.synced_at) <= posting_month
  LEFT JOIN edits e
    ON e.ledger = i.ledger AND e.item = i.id AND date_trunc('month', e.synced_at) <= posting_month
  QUALIFY row_number() OVER (PARTITION BY i.ledger, i.id, posting_month
                             ORDER BY e.changed_at DESC, e.id DESC) = 1
)
SELECT ledger, source_id, posting_month, business_month,
       (worth - lag(worth, 1, 0) OVER (PARTITION BY ledger, source_id ORDER BY posting_month)
       )::DECIMAL(29, 4) AS posted_amount,
       worth::DECIMAL(19, 4) AS booked_amount
FROM closes
QUALIFY posted_amount != 0
