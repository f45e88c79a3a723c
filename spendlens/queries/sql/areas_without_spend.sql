SELECT area_id, area_name FROM areas ANTI JOIN expenses_raw USING (area_id)
