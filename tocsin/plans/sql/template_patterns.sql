-- uses: template_details
SELECT *, template_id AS pattern FROM template_details
