-- Word templates of the template folder: .docx in any case, no ~$ lock files.
select distinct file_name
from template_files
where lower(file_name) like '%.docx' and not starts_with(file_name, '~$')
