-- uses: dump_findings
SELECT * EXCLUDE (position) FROM dump_findings
