-- uses: fever_data_availability, eligible_surveys, question_flag_sheet, regional_fever_summary
-- uses: national_fever_summary, survey_indicators, national_with_indicators
SELECT s.survey_id,
       (SELECT count(*) FROM fever_data_availability WHERE survey_id = s.survey_id) AS availability_rows,
       (SELECT count(*) FROM eligible_surveys WHERE survey_id = s.survey_id) AS eligible_rows,
       (SELECT count(*) FROM question_flag_sheet WHERE survey_id = s.survey_id) AS question_rows,
       (SELECT count(*) FROM regional_fever_summary WHERE survey_id = s.survey_id) AS regional_rows,
       (SELECT count(*) FROM national_fever_summary WHERE survey_id = s.survey_id) AS national_rows,
       (SELECT count(*) FROM survey_indicators WHERE survey_id = s.survey_id) AS indicator_rows,
       (SELECT count(*) FROM national_with_indicators WHERE survey_id = s.survey_id) AS final_rows
FROM (SELECT survey_id FROM downloads UNION SELECT survey_id FROM record_spec) s
