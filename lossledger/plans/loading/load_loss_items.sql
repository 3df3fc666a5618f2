SELECT * EXCLUDE (file_path, line_no, loss_proof) FROM {{linked_items}}
