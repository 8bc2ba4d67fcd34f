SELECT DISTINCT b.row_id AS birth_row_id, h.row_id AS health_row_id, survey_id, caseid, bidx, b8, h22, h31
FROM births b JOIN child_health h USING (survey_id, caseid)
WHERE hidx = bidx AND trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(bidx, ' ') <> '' AND bidx <> 'N/A'
  AND abs(epoch_us(b.loaded_at) - epoch_us(h.loaded_at)) <= 168 * 3600000000
