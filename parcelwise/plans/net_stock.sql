-- Sellable stock per product.
SELECT product_id, CASE WHEN contains(sku, 'COMBO') THEN stock_real - stock_reserved
     WHEN contains(lower(category), 'urrea') OR contains(lower(category), 'lock') OR contains(lower(category), 'surtek')
          THEN stock_real + stock_supplier - stock_reserved
     ELSE stock_real - stock_reserved - 1 END AS net_stock FROM products
