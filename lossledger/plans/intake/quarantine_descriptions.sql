SELECT file_path, line_no,
       CASE WHEN coalesce(trim(loss_item, ' '), '') = '' THEN 'empty'
            WHEN NOT regexp_matches(loss_item, '\d') THEN 'no_digits'
            ELSE 'unparsed' END AS reason,
       type_name, loss_item, loss_proof
FROM snapshot_rows ANTI JOIN {{parse_loss_items}} USING (file_path, line_no)
