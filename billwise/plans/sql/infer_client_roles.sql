-- after: billing_model
answer AS (
    SELECT s.file_name, s.col AS column_name, rf.role,
           EXISTS (SELECT 1 FROM header_roles h WHERE h.family = s.family AND h.role = s.col) AS by_header,
           rf.passed
    FROM (SELECT DISTINCT feed, family, file_name, col FROM shares) s
    LEFT JOIN role_flags rf ON rf.feed = s.feed AND rf.file_name = s.file_name AND rf.col = s.col
    WHERE s.family = 'clients')
SELECT * FROM answer
