WITH @summary
SELECT * FROM summary
