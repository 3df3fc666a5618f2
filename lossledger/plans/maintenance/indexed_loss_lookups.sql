SELECT 'as_of' AS lookup_column, * FROM stored_losses WHERE as_of = '2024-03-01'
UNION ALL SELECT 'category_name', * FROM stored_losses WHERE category_name = 'Troop Carriers'
UNION ALL SELECT 'type_name', * FROM stored_losses WHERE type_name = 'Unidentified tank'
UNION ALL SELECT 'loss_type', * FROM stored_losses WHERE loss_type = 'captured'
