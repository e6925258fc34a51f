-- A compacted copy holds exactly the rows of the flow table.
SELECT * FROM flow_records
