-- Every record's winners and grade once the stream has caught up.
-- uses: record_grades
SELECT * FROM record_grades
