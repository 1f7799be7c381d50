"""Jobs for the drop folder's files and file versions, including import and export."""
