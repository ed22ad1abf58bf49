-- With no filter chosen, every cleaned order is selected.
SELECT * FROM clean_orders
