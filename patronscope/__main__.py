from patronscope.cli import main

main()
