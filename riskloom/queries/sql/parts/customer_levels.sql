-- Needs: customers. Gives the three categories in long form.
SELECT customer_id,
       unnest(['most_used_channel', 'most_used_category', 'most_used_pricing']) AS source_column,
       unnest([1, 2, 3]) AS source_no,
       unnest([most_used_channel, most_used_category, most_used_pricing]) AS level_text
FROM customers
