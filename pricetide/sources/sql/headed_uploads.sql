-- uses: upload_records
SELECT upload_id FROM upload_records
WHERE record_no = 0
  AND fields = ['id', 'item', 'price', 'currency', 'created_at', 'updated_at', 'system_timestamp']
