"""SQL of the published views.

A view holds a query, not rows: it reads whatever version of the star tables is current
when it is asked. ``{db}`` stands for the database of the store. The DataFrame reports of
``starmart.operators`` give the same rows.
"""

from __future__ import annotations

VIEWS: dict[str, str] = {
    "sales_by_region": """
        SELECT count(DISTINCT order_id) AS order_count, sum(total_amount) AS total_revenue, sum(quantity) AS units_sold,
               CAST(sum(total_amount) / nullif(count(DISTINCT order_id), 0) AS DECIMAL(24, 6)) AS average_order_value,
               region, channel, brand, year, month_name
        FROM {db}.fact_orders
        LEFT JOIN {db}.dim_stores USING (store_id)
        LEFT JOIN {db}.dim_dates ON date_id = order_date
        WHERE total_amount IS NOT NULL
        GROUP BY region, channel, brand, year, month_name""",
    "sales_by_category": """
        SELECT count(DISTINCT order_id) AS order_count, sum(total_amount) AS total_revenue, sum(quantity) AS units_sold,
               CAST(100 * sum(discount_pct) / nullif(count(discount_pct), 0) AS DECIMAL(8, 1)) AS average_discount,
               region, category
        FROM {db}.fact_orders
        LEFT JOIN (SELECT product_id, category FROM {db}.dim_products) USING (product_id)
        LEFT JOIN (SELECT store_id, region FROM {db}.dim_stores) USING (store_id)
        WHERE total_amount IS NOT NULL
        GROUP BY region, category""",
    "low_stock_alerts": """
        WITH counts AS (
            SELECT *, reorder_level - quantity_on_hand AS shortfall
            FROM {db}.fact_inventory JOIN {db}.dim_products USING (product_id))
        SELECT product_name, category, reorder_level, store_name, region, brand, quantity_on_hand, shortfall,
               quantity_on_order, snapshot_date
        FROM counts LEFT JOIN {db}.dim_stores USING (store_id)
        WHERE shortfall > 0""",
    "customer_account_health": """
        WITH revenue AS (
            SELECT customer_id, sum(total_amount) AS amount, max(order_date) AS last_date
            FROM {db}.fact_orders WHERE total_amount IS NOT NULL GROUP BY customer_id)
        SELECT customer_id, customer_name, channel, region, credit_limit, account_status,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS lifetime_revenue,
               if(email IS NULL, 1, 0) AS missing_email_flag, max(last_date) AS last_order_date
        FROM {db}.dim_customers LEFT JOIN revenue USING (customer_id)
        GROUP BY customer_id, customer_name, channel, region, credit_limit, account_status, if(email IS NULL, 1, 0)""",
    "orphaned_products": """
        SELECT order_id, order_date, product_id, store_id, customer_id
        FROM {db}.fact_orders LEFT ANTI JOIN {db}.dim_products USING (product_id)""",
    "duplicate_orders": """
        SELECT order_date, store_id, product_id, customer_id, quantity, total_amount, count(*) AS duplicate_count
        FROM {db}.fact_orders
        GROUP BY ALL
        HAVING duplicate_count > 1""",
    "missing_emails": "SELECT * FROM {db}.dim_customers WHERE email IS NULL",
    "null_totals": """
        SELECT order_id, order_date, store_id, product_id, customer_id
        FROM {db}.fact_orders WHERE total_amount IS NULL""",
    "inactive_with_sales": """
        WITH last_orders AS (
            SELECT customer_id, max(order_date) AS last_order_date
            FROM {db}.fact_orders WHERE total_amount IS NOT NULL GROUP BY customer_id)
        SELECT DISTINCT customer_id, customer_name, channel, region, credit_limit, account_status, last_order_date
        FROM {db}.dim_customers JOIN last_orders USING (customer_id)
        WHERE account_status = 'Inactive'""",
}
